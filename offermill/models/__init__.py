"""Models trained on the logs and datasets: click scoring, ranking, segmentation and audiences."""
