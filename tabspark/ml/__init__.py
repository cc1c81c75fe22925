"""Pipeline stages that are fitted on a DataFrame, implemented as ``pyspark.ml`` estimators and models."""

# Input and output column names shared by the stages.
FEATURES = "features"
PREDICTION = "prediction"
PROBABILITY = "probability"
