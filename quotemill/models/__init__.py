"""Statistical price models with distributed fitting and scoring."""
