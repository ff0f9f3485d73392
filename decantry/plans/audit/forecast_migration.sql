SELECT label, figure AS expected FROM load_figures
