"""Data preparation for modelling: imputation, winsorization, scaling, encoding and splitting."""
