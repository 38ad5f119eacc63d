-- The flower table with lower-case, underscore-separated names (already in that form).
SELECT flower_id, sepal_length, sepal_width, petal_length, petal_width, species FROM flowers
