"""Spark ML models trained on the archive: clutter scoring, nowcasting and rain regimes."""
