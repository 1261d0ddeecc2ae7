-- The amount $1 rounded to cents, halves away from zero.
round($1, 2)::DECIMAL(10, 2)
