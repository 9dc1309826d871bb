"""Run face model inference on person crops and report emotion, gender and age."""
