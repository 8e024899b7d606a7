-- The valid flares that are strong by the rules and have a date.
SELECT * FROM ${valid_flares} WHERE label = 1 AND flare_date IS NOT NULL
