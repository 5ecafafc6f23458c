"""Models trained on the tables. Training is distributed; only fitted parameters are collected."""
