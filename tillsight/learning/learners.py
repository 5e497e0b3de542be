"""Factories for MLlib estimators with the project's default hyperparameters. All read ``features`` and ``label``."""

from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)

from tillsight.functions.draws import SEED


def logistic() -> LogisticRegression:
    """Create a logistic regression classifier with L2 regularization on standardized features."""
    return LogisticRegression(
        family="binomial", regParam=0.01, maxIter=100, standardization=True
    )


def linear_svm() -> LinearSVC:
    """Create a linear support vector machine with the same regularization as :func:`logistic`."""
    return LinearSVC(regParam=0.01, maxIter=100, standardization=True)


def naive_bayes() -> NaiveBayes:
    """Create a multinomial naive Bayes classifier. Features must be scaled to [0, 1]."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


def forest(trees: int = 100, depth: int = 8) -> RandomForestClassifier:
    """Create a random forest classifier that considers sqrt(n) of the n features at each split."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=SEED
    )


def boosted_trees(
    trees: int = 50, depth: int = 5, step_size: float = 0.1
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier with logistic loss."""
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=step_size, seed=SEED)


def linear_regression() -> LinearRegression:
    """Create a least squares regressor with elastic net regularization (equal parts L1 and L2)."""
    return LinearRegression(
        regParam=0.1, elasticNetParam=0.5, maxIter=100, standardization=True
    )


def regression_tree() -> DecisionTreeRegressor:
    """Create a decision tree regressor."""
    return DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=5, seed=SEED)


def regression_forest(trees: int = 100, depth: int = 8) -> RandomForestRegressor:
    """Create a random forest regressor."""
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=SEED)


CLASSIFIERS = {
    "logistic": logistic,
    "forest": forest,
    "naive_bayes": naive_bayes,
    "linear_svm": linear_svm,
    "boosted_trees": boosted_trees,
}
REGRESSORS = {
    "linear": linear_regression,
    "tree": regression_tree,
    "forest": regression_forest,
}
