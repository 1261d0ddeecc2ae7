SELECT * FROM ${after_the_day dealership_measures}
