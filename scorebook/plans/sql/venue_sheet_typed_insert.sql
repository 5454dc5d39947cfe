WITH trimmed AS (
    SELECT *, trim(COLUMNS('capacity|flood_light|established_dt|lattitude|longitude'), ' ') AS "typed_\0"
    FROM (SELECT DISTINCT * FROM venue_sheets)
), converted AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(typed_capacity, '[0-9]+') THEN try_cast(typed_capacity AS BIGINT) END AS capacity,
        CASE typed_flood_light WHEN '1' THEN true WHEN '0' THEN false END AS flood_light,
        CASE WHEN regexp_full_match(typed_established_dt, '\d{4}-\d\d-\d\d')
            THEN try_cast(typed_established_dt AS DATE) END AS established_dt,
        CASE WHEN regexp_full_match(typed_lattitude, '-?\d+(\.\d+)?')
            THEN try_cast(typed_lattitude AS DECIMAL(10, 6)) END AS lattitude,
        CASE WHEN regexp_full_match(typed_longitude, '-?\d+(\.\d+)?')
            THEN try_cast(typed_longitude AS DECIMAL(10, 6)) END AS longitude
    )
    FROM trimmed
)
SELECT sheet_id, venue_name, city, state_name AS state, country, continent, end_names, capacity, pitch, flood_light,
       established_dt, playing_area, other_sports, curator, lattitude, longitude,
       len([1 FOR is_bad IN [
           typed_capacity <> '' AND capacity IS NULL,
           typed_flood_light <> '' AND flood_light IS NULL,
           typed_established_dt <> '' AND established_dt IS NULL,
           typed_lattitude <> '' AND lattitude IS NULL,
           typed_longitude <> '' AND longitude IS NULL
       ] IF is_bad]) AS bad_values
FROM converted
