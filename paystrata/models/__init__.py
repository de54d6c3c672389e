"""Models trained on accepted payments: fraud probability, risk weights, sender segments and anomaly scores."""
