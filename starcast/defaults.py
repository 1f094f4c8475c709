"""Default settings for the rating study, used as default job arguments."""

from fractions import Fraction

# Rating scale bounds. The midpoint is the constant baseline prediction.
MIN_RATING = 0.0
MAX_RATING = 5.0
CONSTANT_PREDICTION = 2.5

# Acceptance threshold: the final model's holdout RMSE must be below this.
TARGET_RMSE = 0.8649

# Fractions and seeds for the stratified holdout and test splits.
HOLDOUT_FRACTION = Fraction(1, 10)
HOLDOUT_SEED = 1
TEST_FRACTION = Fraction(1, 5)
TEST_SEED = 123

# Test set percentages and seeds for measuring how sensitive the error is to the split.
SENSITIVITY_PERCENTS = (10, 20, 50)
SENSITIVITY_SEEDS = (1, 123, 1234)

# Effect model regularization: default strength, fine search grid and coarse search grid.
LAMBDA = 5.25
LAMBDA_STEP = 0.25
LAMBDA_GRID = tuple(step * LAMBDA_STEP for step in range(41))
COARSE_LAMBDA_STEP = 2.0
COARSE_LAMBDA_GRID = tuple(step * COARSE_LAMBDA_STEP for step in range(51))

# Matrix factorization: tuning grid, iteration counts, and seed for folds and factor initialization.
FACTOR_DIMS = (10, 20, 30)
FACTOR_PENALTIES = (0.01, 0.1)
TUNING_ITERATIONS = 10
TRAINING_ITERATIONS = 20
FACTOR_SEED = 1234

# Neighbourhood model: number of nearest movies, and the number of common users at which shrinkage
# halves the cosine similarity.
N_NEIGHBOURS = 20
SIMILARITY_SHRINKAGE = 100.0

# Minimum rating for a movie to count as liked.
LIKED_RATING = 4.0

# Cross-validation fold count and report sizes.
N_FOLDS = 5
HISTOGRAM_BINS = 30
PREVIEW_ROWS = 6
TOP_N = 10

# Scores equal to this many decimals are tied, so floating-point summation order doesn't matter.
TIE_DECIMALS = 9
