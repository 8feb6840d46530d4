"""Common error terms in German, French and Spanish, used to normalize messages to English for comparison."""

# Maps each canonical English word to its space-separated synonyms and translations.
TRANSLATIONS = {
    "access": "permission zugriff berechtigung accès autorisation acceso permiso",
    "column": "spalte colonne columna",
    "connection": "verbindung connexion conexión",
    "denied": "refused verweigert abgelehnt refusé refusée denegado denegada rechazada",
    "disk": "festplatte datenträger disque disco",
    "duplicate": "doppelt doppelter doublon dupliquée duplicado duplicada",
    "error": "fehler erreur",
    "exceeded": "überschritten dépassé dépassée excedido superado",
    "expired": "abgelaufen expiré expirée caducado",
    "failed": "fehlgeschlagen échec échoué falló fallido",
    "file": "datei fichier archivo fichero",
    "folder": "directory ordner verzeichnis dossier répertoire carpeta directorio",
    "found": "gefunden trouvé trouvée encontrado encontrada",
    "full": "voll plein lleno",
    "invalid": "ungültig ungültiger ungültige invalide inválido inválida",
    "key": "schlüssel clé clave",
    "locked": "gesperrt verrouillé verrouillée bloqueado bloqueada",
    "lost": "verloren perdu perdue perdido perdida",
    "memory": "arbeitsspeicher mémoire memoria",
    "missing": "fehlt manquant manquante falta",
    "not": "no nicht kein keine pas non",
    "row": "zeile ligne fila",
    "table": "tabelle tabla",
    "timeout": "zeitüberschreitung zeitlimit délai",
    "value": "wert valeur valor",
}

# Articles, prepositions and auxiliary verbs in all four languages, which translations may not preserve.
STOP_WORDS = """a an the for to of in on at is was der das den dem ein eine für zu zum zur von im auf ist wurde
    le la les l un une pour au à de du d dans sur est el los una para al del en es""".split()

WORD_TO_ENGLISH = {
    word: english for english, words in TRANSLATIONS.items() for word in words.split()
}
