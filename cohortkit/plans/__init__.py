"""Questionnaire presets, stage jobs and ready-made queries built from the operators."""
