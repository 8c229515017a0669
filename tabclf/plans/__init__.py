"""Multi-step plans on Spark ML: fitting, scoring, model selection, recipes and workflows."""
