"""Numpy helpers that tasks apply to one batch of pictures or one short block of frames."""
