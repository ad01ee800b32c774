-- Coefficients of Z = a * R^b.
SELECT relation, a::DOUBLE AS a, b::DOUBLE AS b
FROM (VALUES ('marshall_palmer', 200, 1.6), ('tropical', 300, 1.4), ('convective', 486, 1.37),
    ('stratiform', 223, 1.53)) AS known (relation, a, b)
