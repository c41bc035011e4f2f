"""Bot, segmentation, load forecast, novelty and route template models trained on staged history."""
