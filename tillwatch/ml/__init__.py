"""The fraud model: training, tuning and evaluating gradient-boosted trees with Spark MLlib."""
