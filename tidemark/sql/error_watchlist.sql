-- Clicks at most ten minutes after an error page of the same user, by record time.
WITH {clicks}
SELECT c."partition", c."offset", c.id, c.url, c.t, max(e.t) AS error_t
FROM clicks c JOIN clicks e ON e.id = c.id AND e.t < c.t AND e.t >= c.t - 600000 AND string_split(e.url, '?')[1] = '/error'
GROUP BY c.topic, c."partition", c."offset", c.id, c.url, c.t
