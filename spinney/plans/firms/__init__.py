"""Jobs for predicting firm bankruptcy from financial ratios."""
