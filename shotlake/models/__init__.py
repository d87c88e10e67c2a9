"""Statistical models. All passes over the data run in Spark; only a few parameters are kept on the driver."""
