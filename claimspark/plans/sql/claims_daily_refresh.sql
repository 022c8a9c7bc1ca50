-- The daily run publishes the feature mart.
-- uses: mart_ml_features
SELECT * FROM mart_ml_features
