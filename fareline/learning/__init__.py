"""Machine learning models trained on trip data: fares, tips, travel times, demand and anomalies."""
