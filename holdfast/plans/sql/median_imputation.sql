PIVOT $imputed_cells ON feature USING any_value(x)
