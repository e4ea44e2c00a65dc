WITH RECURSIVE requests AS (
    SELECT request_id, any_value(attempts) AS attempts FROM search_responses GROUP BY request_id
), tried AS (
    SELECT unnest(attempts) AS attempt FROM requests
), flights AS (
    SELECT unnest(attempt.flights) AS flight FROM tried
), names AS (
    SELECT flight.name AS name, count(*) AS n_flights,
           trim(regexp_replace(upper(flight.name), '[\s\x{00A0}]+', ' ', 'g')) AS form
    FROM flights GROUP BY flight.name
), forms AS (
    SELECT form, sum(n_flights) AS weight, first(name ORDER BY n_flights DESC, name) AS carrier
    FROM names WHERE form <> '' GROUP BY form
), corrections AS (
    SELECT a.form, first(b.form ORDER BY b.weight DESC, b.form) AS correct
    FROM forms a JOIN forms b ON b.weight >= 20 * a.weight AND levenshtein(a.form, b.form) = 1
    WHERE length(a.form) >= 5 AND length(b.form) >= 5
    GROUP BY a.form
), followed AS (
    SELECT form, form AS reached, 0 AS steps FROM forms
    UNION ALL
    SELECT f.form, c.correct, steps + 1 FROM followed f JOIN corrections c ON c.form = f.reached
), final AS (
    SELECT form, last(reached ORDER BY steps) AS reached FROM followed GROUP BY form
)
SELECT n.name, n.n_flights, forms.carrier
FROM names n JOIN final ON final.form = n.form JOIN forms ON forms.form = final.reached
