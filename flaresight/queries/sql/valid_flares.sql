-- The catalogue rows with an id and five usable measures.
SELECT * FROM ${catalogue_rows} WHERE is_valid
