"""Loan default models, with distributed training and hyperparameter search."""
