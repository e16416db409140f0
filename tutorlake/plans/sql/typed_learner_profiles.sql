-- Typed, trimmed profile versions with a current-version flag.
WITH {{profiles}}
SELECT * FROM profiles
