-- The nutrients of the graph with their units.
SELECT unnest(names) AS nutrient, unit
FROM (
    VALUES
        ('kcal', ['energy_kcal']),
        ('g', ['protein_g', 'fat_g', 'carbohydrate_g', 'fiber_g', 'sugar_g', 'salt_g']),
        ('mg', ['sodium_mg', 'calcium_mg', 'iron_mg', 'magnesium_mg', 'potassium_mg', 'zinc_mg', 'vitamin_c_mg', 'vitamin_e_mg']),
        (NULL, ['vitamin_a_ug', 'vitamin_d_ug', 'total_vitamins', 'vitamin_density'])
) AS units(unit, names)
