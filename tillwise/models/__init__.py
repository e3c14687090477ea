"""Machine learning counterparts of the rule-based segments and offers.

Each model is trained on the data available at a cutoff date, is saved as a small table, and can
then score any later date. Each backtest sets the cutoff one horizon before the analysis date and
compares the scores with actual outcomes.
"""
