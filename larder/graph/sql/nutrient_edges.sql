-- Every non-null nutrient cell of the graph's foods.
UNPIVOT graph_foods ON COLUMNS('_(kcal|g|mg|ug|vitamins|density)$') INTO NAME nutrient VALUE amount
