"""Machine learning jobs over the logs. They follow the same interface as the jobs in ``footfall.plans``.

Training jobs save their model to ``<output>/model`` and score with the saved copy, so the evaluated model is the one
that later runs would load.
"""
