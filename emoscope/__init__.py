"""Emotion-response study analytics on Spark.

Cleans frame-by-frame facial-expression scores, aligns them with the image
schedule, compares them with self-reports and normative ratings in the
valence-arousal plane, and trains and evaluates models on the result.
"""

__version__ = "0.1.0"
