"""Statistical and machine learning models of station readings."""
