"""Feature engineering and MLlib pipelines for the ML models. The jobs in ``plans.models`` train and apply them."""
