-- The text $1 with each word's first character in upper case and the rest in lower case.
CASE WHEN $1 = '' THEN '' ELSE array_to_string(
    list_transform(
        regexp_extract_all($1, '(?s)(?:[^[:space:][:punct:]]|[''`=])+|.'),
        lambda word: upper(word[1]) || lower(word[2:])
    ),
    ''
) END
