SELECT row_id, flareid, flare_date, month, day
FROM ${catalogue_rows}
WHERE flareid IS NOT NULL AND flare_date IS NOT NULL
