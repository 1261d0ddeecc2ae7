SELECT * EXCLUDE (parent_model), failures = 0 AS passed FROM ${check_failures}
