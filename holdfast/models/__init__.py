"""Components fitted on training data: preprocessing, classifiers, calibration and bundles."""
