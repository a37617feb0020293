"""Ad click analytics and click fraud detection on Spark."""

__version__ = "0.1.0"
