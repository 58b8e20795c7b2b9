"""Magnetic moment models: inference, training, persistence and evaluation."""
