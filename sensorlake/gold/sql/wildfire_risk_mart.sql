${zone_figures(readings)}
