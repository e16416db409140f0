kept AS (SELECT * FROM paths WHERE nd <> '' AND nt <> '' AND ns <> '')
