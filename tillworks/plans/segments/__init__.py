"""Demographic and behavioural customer segmentation."""
