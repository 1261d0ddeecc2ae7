-- The text $1 in lower case with its ASCII white space squeezed, or null if nothing is left.
nullif(trim(regexp_replace(lower($1), '[[:space:]]+', ' ', 'g'), ' '), '')
