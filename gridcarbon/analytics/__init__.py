"""Reports on emissions and intensity for dashboards, sustainability teams and charging apps."""
