${sensor_figures(readings)}
