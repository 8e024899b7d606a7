-- The complete rows of the label sheet that call a flare strong.
SELECT * FROM reviewed_flares WHERE label = 1 AND COLUMNS(*) IS NOT NULL
