"""Reports, their building blocks as jobs, analyses, estimates, delivery and refresh."""
