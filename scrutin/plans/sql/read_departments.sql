SELECT properties.code AS code, properties.nom AS nom, geometry FROM departments
