"""Jobs for binary classification of plays in the listening history."""
