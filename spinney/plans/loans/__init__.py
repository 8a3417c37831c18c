"""Jobs for predicting the binary ``loan_status`` label of loan applications."""
