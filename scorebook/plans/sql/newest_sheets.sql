-- The latest sheet of each ground, typed.
WITH newest AS (
    SELECT DISTINCT ON (venue_name, city) sheet_id FROM venue_sheets ORDER BY updated_ts DESC NULLS LAST, sheet_id DESC
)
SELECT *
FROM (${venue_sheet_typed_insert}) SEMI JOIN newest USING (sheet_id)
WHERE venue_name IS NOT NULL AND city IS NOT NULL
