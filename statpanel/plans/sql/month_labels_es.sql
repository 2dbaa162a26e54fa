-- Spanish month labels of every price period.
WITH p AS (SELECT DISTINCT period FROM cpi_values),
n AS (SELECT period, ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre',
                     'Octubre','Noviembre','Diciembre'][month(period)] AS name FROM p)
SELECT period, name || ' del ' || year(period) AS long_label, name || ' ' || year(period) AS short_label,
       upper(name || ' ' || year(period)) AS upper_label,
       month(period) || '-' || year(period) AS numeric_label
FROM n
