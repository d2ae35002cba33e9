"""Models fitted on Spark. Each is a small set of parameters that can be saved, loaded and applied again."""
