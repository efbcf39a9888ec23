"""Models and detectors trained on readings and frames."""
