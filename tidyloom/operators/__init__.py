"""DataFrame-to-DataFrame operators: profiling, imputation, scaling, outlier handling, merging and feature extraction."""
