-- JSON writes a date as text, so the one date column is taken out before texts are measured.
WITH listed AS (
    SELECT table_name, id, json_keys(cells) AS names,
           if(id IS NULL, [], json_extract(json_merge_patch(cells, '{"full_dt": 0}'), '$.*')) AS fields
    FROM (${star_rows})
)
SELECT table_name, upper(array_to_string(any_value(names), ',')) AS header, count(id) AS row_count,
       sum(len([1 FOR field IN fields IF coalesce(field::VARCHAR, 'null') IN ('null', '"\\N"')]))::BIGINT AS null_cells,
       coalesce(sum(list_sum([
           length(field ->> '$') FOR field IN fields IF json_type(field) = 'VARCHAR' AND field::VARCHAR <> '"\\N"'
       ])), 0)::BIGINT AS text_chars
FROM listed
GROUP BY table_name
