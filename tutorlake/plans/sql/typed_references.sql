-- References with trimmed text, lower-cased reliability and a content hash.
WITH {{refs_2}}
SELECT * FROM refs
