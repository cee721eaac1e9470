"""Models trained on the citation store to impute missing values and plan feed searches."""

# Holdout set: records excluded from training and used to evaluate model accuracy.
IS_HELD_OUT = "(uid % 5 = 0)"
