"""Fair-price models: data splitting, training, calibration, evaluation and explainability.

Every model is trained on the ``log_price`` target and has a ``predict`` method that adds ``predicted_log_price``.
"""
