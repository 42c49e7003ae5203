-- The categories snapshot as Gold reads it: every Bronze row, typed.
SELECT * FROM {{ typed_categories }}
