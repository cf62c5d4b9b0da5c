"""Multi-step pipelines that persist state in tables and can be rerun or resumed."""
