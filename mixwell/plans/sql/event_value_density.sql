-- Standard normal log-density and density of each distinct (event_id, value).
SELECT DISTINCT event_id, value,
       -0.5 * (ln(2 * pi()) + value * value) AS log_density,
       exp(-0.5 * (ln(2 * pi()) + value * value)) AS density
FROM events
WHERE value IS NOT NULL AND isfinite(value)
