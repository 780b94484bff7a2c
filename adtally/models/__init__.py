"""Statistical models built on the counts: uncertainty, priors, time-of-day effects, predictions and outliers."""
